SELECT doc_name, if(json_valid(body), body, NULL)::JSON AS document FROM taxonomy_files
